"""DataFrame-to-DataFrame operators, with one module per type of analysis.

Entity analytics exclude rows with a null entity or timestamp. Null dimension values form their own
group, and monetary amounts remain exact decimals.

Any key may be heavily skewed. Operators therefore aggregate raw rows first, which benefits from
map-side partial aggregation, before applying a window or joining on that key. The remaining row
count per key is bounded by the number of calendar periods and doesn't grow with input volume.
"""
