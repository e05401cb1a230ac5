"""DataFrame-in, DataFrame-out operators.

A *layer* has a WKB ``geom`` column and a ``bbox`` column with its bounding box. A *points* DataFrame has ``x`` and
``y`` columns. All other columns are *attributes*. ``by`` lists the attributes to group by, with null treated as a
distinct key value. Column names starting with an underscore are reserved for the operators.
"""
