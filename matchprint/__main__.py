"""Entry point for `python -m matchprint` and for `spark-submit`."""

from matchprint.cli import main

if __name__ == "__main__":
    main()
