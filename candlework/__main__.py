"""Entry point for ``python -m candlework`` and ``spark-submit``."""

from candlework.cli import main

if __name__ == "__main__":
    main()
