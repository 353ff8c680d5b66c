"""Entry point for ``python -m epitally``. This file can also be passed to ``spark-submit``."""

from epitally.cli import main

if __name__ == "__main__":
    main()
