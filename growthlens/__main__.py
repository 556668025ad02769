"""Entry point for ``python -m growthlens`` and ``spark-submit``."""

from growthlens.cli import main

if __name__ == "__main__":
    main()
