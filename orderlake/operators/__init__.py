"""DataFrame-to-DataFrame operators: cleaning, modelling, reporting and checks."""
