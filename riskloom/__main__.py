"""Entry point for ``python -m riskloom`` and for ``spark-submit``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
