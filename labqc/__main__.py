"""Entry point for ``python -m labqc`` and ``spark-submit``."""

from labqc.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
