WITH clean_assignments AS (
SELECT user_id, experiment_name, lower(regexp_replace(variant, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS variant, assigned_at
FROM experiment_assignments
WHERE user_id IS NOT NULL AND variant IN ('control', 'treatment')
),
tests AS (
SELECT experiment_name, cu AS control_users, tu AS treatment_users,
       CASE WHEN cu + tu > 0 THEN ((cu - (cu + tu) / 2.0) ^ 2 + (tu - (cu + tu) / 2.0) ^ 2) / ((cu + tu) / 2.0) END AS chi_square
FROM (SELECT experiment_name,
             count(DISTINCT CASE WHEN variant = 'control' THEN user_id END) AS cu,
             count(DISTINCT CASE WHEN variant = 'treatment' THEN user_id END) AS tu
      FROM clean_assignments GROUP BY experiment_name)
)
-- Chi-square upper tail with one degree of freedom: the two-sided normal tail at sqrt(chi_square).
SELECT experiment_name, control_users, treatment_users, chi_square,
       CASE WHEN sqrt(chi_square) IS NULL THEN NULL
            WHEN sqrt(chi_square) > 37 THEN 0.0
            WHEN sqrt(chi_square) < 7.07106781186547 THEN 2 * exp(-sqrt(chi_square) * sqrt(chi_square) / 2)
                * ((((((0.0352624965998911 * sqrt(chi_square) + 0.700383064443688) * sqrt(chi_square) + 6.37396220353165) * sqrt(chi_square) + 33.912866078383) * sqrt(chi_square)
                    + 112.079291497871) * sqrt(chi_square) + 221.213596169931) * sqrt(chi_square) + 220.206867912376)
                / (((((((0.0883883476483184 * sqrt(chi_square) + 1.75566716318264) * sqrt(chi_square) + 16.064177579207) * sqrt(chi_square) + 86.7807322029461) * sqrt(chi_square)
                    + 296.564248779674) * sqrt(chi_square) + 637.333633378831) * sqrt(chi_square) + 793.826512519948) * sqrt(chi_square) + 440.413735824752)
            ELSE 2 * exp(-sqrt(chi_square) * sqrt(chi_square) / 2)
                / (sqrt(chi_square) + 1 / (sqrt(chi_square) + 2 / (sqrt(chi_square) + 3 / (sqrt(chi_square) + 4 / (sqrt(chi_square) + 0.65))))) / 2.506628274631
       END AS p_value
FROM tests
