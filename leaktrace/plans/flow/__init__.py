"""Order flow per source IP: order volumes, sellers accessed and changes over time."""
