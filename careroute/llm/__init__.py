"""Training-data preparation: filtering, de-duplication, decontamination, mixing, sharding.

Nothing else in the library imports this subpackage.  Each module holds one operator with a
general interface over DataFrames; ``queries`` applies them to whole tables.
"""
