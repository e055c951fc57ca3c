"""Entry point for ``python -m lanecast`` and ``spark-submit``."""

from lanecast.cli import main

if __name__ == "__main__":
    main()
