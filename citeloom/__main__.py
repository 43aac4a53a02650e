"""Run as ``python -m citeloom`` or through ``spark-submit``."""

from citeloom.cli.main import main

if __name__ == "__main__":
    main()
