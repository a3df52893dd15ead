"""Reports on the star schema.

A sales argument accepts either the fact table or the output of `facts.to_sale_lines` for a silver
table, since these reports only aggregate it. A fact argument must be at the fact table's grain.
"""
