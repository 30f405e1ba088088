-- The stored fund dimension.
SELECT * FROM cleaned_funds
