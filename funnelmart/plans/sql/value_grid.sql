-- Value scores by location and account tier, for established and other accounts.
SELECT region_filled, account_tier, established::DOUBLE AS if_established, other::DOUBLE AS if_not
FROM (VALUES
    ('1.Bay Area', '1.Platinum', 11.7, 56.6), ('1.Bay Area', '2.Gold', 11.7, 22.2),
    ('1.Bay Area', '3.Silver', 9.1, 14.7), ('1.Bay Area', '4.Bronze', 5.85, 11.5),
    ('2.Rest of US', '1.Platinum', 11.7, 29.2), ('2.Rest of US', '2.Gold', 11.7, 23.4),
    ('2.Rest of US', '3.Silver', 6.5, 13), ('2.Rest of US', '4.Bronze', 3.9, 7.4),
    ('3.Top 30 GDP', '1.Platinum', 5.9, 5.8), ('3.Top 30 GDP', '2.Gold', 5.9, 4.7),
    ('3.Top 30 GDP', '3.Silver', 3.3, 2.6), ('3.Top 30 GDP', '4.Bronze', 2, 1.5),
    ('4.Others', '1.Platinum', 2, 1.9), ('4.Others', '2.Gold', 2, 1.6),
    ('4.Others', '3.Silver', 1.1, 0.9), ('4.Others', '4.Bronze', 0.7, 0.5)
) AS cells(region_filled, account_tier, established, other)
