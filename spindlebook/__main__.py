"""Entry point for `python -m spindlebook` and for spark-submit."""

from spindlebook.cli import main

if __name__ == "__main__":
    main()
