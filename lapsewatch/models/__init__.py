"""Statistical and machine learning models of posting behaviour."""
