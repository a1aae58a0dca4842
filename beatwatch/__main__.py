"""Entry point for `python -m beatwatch` and for `spark-submit`."""

from beatwatch.cli import main

if __name__ == "__main__":
    main()
