"""CLI entry point: run ``python -m featureworks`` or pass this file to ``spark-submit``."""

from featureworks.cli import main

if __name__ == "__main__":
    main()
