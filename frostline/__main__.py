"""CLI entry point, run with ``python -m frostline`` or as the ``spark-submit`` application file."""

from frostline.cli import main

if __name__ == "__main__":
    main()
