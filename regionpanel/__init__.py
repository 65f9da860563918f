"""Regional panel analytics on Spark.

Reads untidy regional source tables (population by age, monthly sales and tax, income, labour
force, shop license rosters, a zip directory and county outlines), cleans them to one
county-by-year grain, joins them into a wide panel, derives market features and fits regressions
that estimate revenue where no market exists yet.

Every step is a function from DataFrames to a DataFrame, so the steps chain with
``DataFrame.transform`` and Catalyst plans the whole job at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
