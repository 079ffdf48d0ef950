-- Answer rows whose ParentId matches no question Id.
SELECT a.Id AS answer_id, a.ParentId AS parent_id, a.OwnerUserId AS owner_user_id, a.CreationDate AS creation_date
FROM answers a
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.Id = a.ParentId)
