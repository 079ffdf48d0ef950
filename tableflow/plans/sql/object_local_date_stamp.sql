-- Each object's modification time as its America/Santiago calendar date.
SELECT name, strftime(timezone('America/Santiago', updated), '%Y%m%d') AS stamp FROM bucket_objects
