"""Jobs that move data through the lake layers: sources, raw, trusted, refined, dashboard."""
