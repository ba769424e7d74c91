"""Entry point for ``python -m assaymart`` and ``spark-submit``."""

from assaymart.cli import main

if __name__ == "__main__":
    main()
