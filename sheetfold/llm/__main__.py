"""Entry point for ``python -m sheetfold.llm`` and ``spark-submit``."""

from sheetfold.llm.cli import main

if __name__ == "__main__":
    main()
