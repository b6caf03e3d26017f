"""Exact fixed-radius neighbour search on the globe, with bounded task size at any point density.

Rows with the same coordinates are aggregated into a weighted *site*. Sites are assigned to the cubic
*cells* of a 3-D grid, sized so that all sites in a cell are within the radius of each other
(``sites``). Cells are partitioned into *tiles*, each shuffled to a task with a halo of neighbouring
sites (``tiles``). *Dense* cells have too many sites for that, so they are split into blocks and
searched with joins instead (``crowds``). Connected components that span tiles are merged afterwards
(``components``).
"""
