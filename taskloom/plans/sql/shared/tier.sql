-- An expression: the tier of a row with the column `inactive_since`.
coalesce(year(inactive_since) || 'Q' || quarter(inactive_since), 'active')
