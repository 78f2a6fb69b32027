"""Machine learning models for deliveries, reviews, freight, sellers and demand.

Each ``fit_*`` function saves its model to a directory. The matching scoring function needs only
that directory, so a separate job can score new data later.
"""
