"""Data sources and sinks: input tables, export files, stores and topics."""
