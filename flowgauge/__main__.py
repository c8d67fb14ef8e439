"""Run with ``python -m flowgauge``, or pass this file to ``spark-submit``."""

from flowgauge.cli import main

main()
