"""User journey analysis: sessions, the purchase funnel and the page transition graph."""
