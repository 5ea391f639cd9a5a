"""End-to-end jobs: each reads a folder of the shop's Parquet tables
(``visitor_events``, ``item_properties_part1``/``part2``, ``category_tree``,
``event_feed``) and returns its result as a DataFrame."""
