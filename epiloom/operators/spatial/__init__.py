"""Vector operators: boundaries, neighbour graphs, hotspots, containment and distances."""
