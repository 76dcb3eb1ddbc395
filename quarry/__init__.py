"""quarry: a Spark warehouse for CRM and ERP sales extracts.

Raw extracts land in a bronze layer, are cleaned into silver, and are combined
into a gold star schema (customer and product dimensions plus a sales fact).
Trend, running-total, share and segmentation queries, two KPI reports and a
suite of data-quality checks run on top.  Everything is expressed as
DataFrame transformations built from Spark's own expressions, so Catalyst
plans it and the work spreads across a cluster.
"""

__all__ = ["config"]
