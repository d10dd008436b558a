"""CLI entry point for `python -m toolcast` and `spark-submit`."""

from toolcast.cli import main

if __name__ == "__main__":
    main()
