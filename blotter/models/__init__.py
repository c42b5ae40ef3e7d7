"""Star schema models: one staging view, ten dimensions and six fact tables, each defined as a DataFrame transformation."""
