"""Entry point for ``python -m riskmart`` and ``spark-submit``."""

from riskmart.cli import main

if __name__ == "__main__":
    main()
