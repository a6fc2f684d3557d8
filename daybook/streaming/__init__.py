"""Jobs that keep a store current as files land.

Rows may arrive days late and none may be dropped, so there are no watermarks. State that grows
with the data would then never leave a state store. It is kept in Parquet instead, reduced to one
row per key, and a batch opens only the folders that it touches.
"""
