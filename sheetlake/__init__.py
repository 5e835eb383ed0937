"""Load manually maintained spreadsheet ad reports into validated bronze and silver tables with Spark."""

__version__ = "0.1.0"
