-- The number that the text column amount spells, rounded to six places, or null.
TRY_CAST(regexp_extract(amount, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DECIMAL(25, 6))
