"""Low-cost approximate aggregations using mergeable sketches, for when exact results are not required."""
