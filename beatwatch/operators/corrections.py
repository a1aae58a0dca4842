"""Compute deltas to crime totals from a stream in which later reports correct earlier ones.

Spark's built-in aggregations do not expose the value that an update replaced, so this uses a custom
stateful function. State is keyed by block: cases whose numbers differ only in the last two
characters. Blocks stay small and, because case numbers are sequential, eliminate most of the calls.

Spark converts every column to pandas on every call, which costs far more than the counting itself.
A block's reports are therefore passed in a single column, in the same JSON format as its state.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row can hold a whole block, so limit Arrow batches by bytes as well as by row count.
CORRECTION_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "512KB"}

_REPORT_COLUMNS = ["micros", "message_id", "crime_type", "arrested"]
_CORRECTION_COLUMNS = pd.Index(["crime_type", "total_crimes", "total_arrests"])


def compute_case_corrections(reports: DataFrame) -> DataFrame:
    """Return each micro-batch's deltas to `total_crimes` and `total_arrests` by crime type.

    `reports` is a stream of `case_number`, `arrived_at`, `message_id`, `crime_type` and `arrested`.
    Each case is counted once, using its latest report. Run the query with `CORRECTION_SETTINGS`.
    """
    reports = reports.selectExpr(
        "left(case_number, length(case_number) - 2) AS block",
        "case_number",
        "unix_micros(arrived_at) AS micros",
        *_REPORT_COLUMNS[1:],
    )
    return (
        reports.mapInPandas(_keep_latest_per_case, "block string, cases string")
        .groupBy("block")
        .applyInPandasWithState(
            _update_case_state,
            "crime_type string, total_crimes bigint, total_arrests bigint",
            "cases string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _keep_latest_per_case(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk by case into one row per block, to limit skew from hot cases."""
    for chunk in chunks:
        sorted_chunk = chunk.sort_values(_REPORT_COLUMNS[:2])
        columns = (
            sorted_chunk[name].tolist()
            for name in ["block", "case_number", *_REPORT_COLUMNS]
        )
        blocks = defaultdict(dict)
        for block, case_number, *report in zip(*columns):
            blocks[block][case_number] = report
        rows = [(block, json.dumps(cases)) for block, cases in blocks.items()]
        yield pd.DataFrame(rows, columns=["block", "cases"])


def _update_case_state(
    _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    cases = json.loads(state.get[0]) if state.exists else {}
    crime_deltas = defaultdict(int)
    arrest_deltas = defaultdict(int)

    def apply_delta(report: list, delta: int) -> None:
        *_, crime_type, arrested = report
        crime_deltas[crime_type] += delta
        arrest_deltas[crime_type] += delta * arrested

    for cases_json in (text for chunk in chunks for text in chunk["cases"]):
        for case_number, report in json.loads(cases_json).items():
            if case_number in cases:
                if report[:2] <= cases[case_number][:2]:
                    continue
                apply_delta(cases[case_number], -1)
            apply_delta(report, 1)
            cases[case_number] = report
    if crime_deltas:
        state.update((json.dumps(cases),))
        rows = [
            (crime_type, crime_deltas[crime_type], arrest_deltas[crime_type])
            for crime_type in crime_deltas
        ]
        # With object dtype, type conversion runs once for many blocks instead of on every call.
        yield pd.DataFrame(np.array(rows, dtype=object), columns=_CORRECTION_COLUMNS)
