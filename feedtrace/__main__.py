"""Run the CLI with ``python -m feedtrace``, or pass this file to ``spark-submit``."""

from feedtrace.cli import main

if __name__ == "__main__":
    main()
