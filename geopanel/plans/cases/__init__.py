"""First-death dates, death rates and recovery rates, by country and worldwide."""
