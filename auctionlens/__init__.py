"""Vehicle-auction market analytics on Spark.

Turns fetched sitemaps and listing pages into versioned listing histories,
and scores those histories into a quarterly 0-100 market index per model.
"""
