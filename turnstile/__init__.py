"""Ticket-sales analytics on Spark.

From raw event and order extracts (or the API pages they come from) this
package builds a per-order buyer feature table and reports how well events
sell, how far their audience travels and how long before the date tickets are
bought, with data-quality summaries alongside. Every operator is a
DataFrame-to-DataFrame transformation made of built-in Spark functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session", "workspace"]
