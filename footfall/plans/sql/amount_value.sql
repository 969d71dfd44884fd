-- The text column amount as a number, or null. One that only reaches 1e18 by rounding begins with a nine.
CASE WHEN abs(${rounded_amount}) < 1000000000000000000 + if(regexp_matches(amount, '^[^1-9]*9'), 0.000001, 0)
     THEN ${rounded_amount} END
