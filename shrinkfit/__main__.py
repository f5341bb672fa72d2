"""Entry point for ``python -m shrinkfit`` and for spark-submit."""

from shrinkfit.cli import main

if __name__ == "__main__":
    main()
