"""Entry point for `python -m martwatch` and `spark-submit`."""

from martwatch.cli import main

if __name__ == "__main__":
    main()
