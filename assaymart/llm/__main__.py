"""Entry point for running the corpus CLI with ``python -m`` or ``spark-submit``."""

from assaymart.llm.cli import main

if __name__ == "__main__":
    main()
