"""Training, persistence, scoring and explanation of the readmission models.

A fitted model is stored as plain tables, ``feature_slots`` and ``tree_nodes``, so models trained
here and externally are scored and explained by the same code.
"""
