"""flowlens: classify and cluster labelled network-connection records on Spark."""

__version__ = "0.1.0"
