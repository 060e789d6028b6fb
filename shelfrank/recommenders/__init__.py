"""Model-based, text-based, hybrid and popularity-based recommenders.

Every recommender returns one row per user and `rank`, ranked best first with ties broken by ascending `asin`.
"""
