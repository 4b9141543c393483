"""Sales and booking analytics for multi-site venues, built on Spark DataFrames.

Loads and reconciles online booking exports and on-site till lines, corrects
misrecorded revenue in exact decimal arithmetic, attributes sales to rooms and
sites, and reports monthly, site and room performance, repeat customers and
period-over-period trends.
"""

__version__ = "0.1.0"
