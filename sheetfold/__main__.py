"""Entry point for ``python -m sheetfold`` and ``spark-submit``."""

from sheetfold.cli import main

if __name__ == "__main__":
    main()
