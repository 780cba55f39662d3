-- Reporting labels of the customer tiers.
SELECT *
FROM (VALUES ('Platinum', '1.Platinum'), ('Gold', '2.Gold'), ('Silver', '3.Silver'),
             ('Bronze', '4.Bronze')) AS t(category, tier)
