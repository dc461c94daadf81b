"""Entry point for ``python -m layerwatch`` and ``spark-submit``."""

from layerwatch.cli import main

if __name__ == "__main__":
    main()
