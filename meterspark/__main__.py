"""CLI entry point: ``python -m meterspark`` or ``spark-submit meterspark/__main__.py``."""

from meterspark.cli import main

if __name__ == "__main__":
    main()
