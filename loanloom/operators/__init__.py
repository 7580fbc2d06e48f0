"""Generic DataFrame-in, DataFrame-out transformations that are independent of the lender's schemas."""
