-- Match statuses that imply an interview, with the type of those that are rejections.
SELECT *
FROM (VALUES ('61', NULL), ('62', NULL), ('64', 'soft'), ('65', 'hard'), ('66', NULL),
             ('67', NULL), ('68', NULL), ('71', NULL), ('Hard Interview Rejection', 'hard'),
             ('Soft Interview Rejection', 'soft'), ('Trial Failed', NULL)) AS s(status, reject_type)
