"""Models trained on page views. Predictive models train on views before a cutoff and can be evaluated on later ones."""
