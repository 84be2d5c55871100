"""A toxicity classifier trained with a counterfactual fairness penalty."""
