"""Curation and analysis of a restaurant-menu archive and a business review
site as Spark DataFrame plans.  See the README for the layout."""
