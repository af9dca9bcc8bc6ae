"""linecraft: line-oriented text and join jobs as Spark DataFrame plans.

Word counts over text files, a map-side lookup join of orders to a product
catalog, and a reduce-side grouped join, rebuilt as composable DataFrame
operators that run on any cluster size. See README.md.
"""

__version__ = "0.1.0"
