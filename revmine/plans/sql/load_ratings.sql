-- Typed ratings of both exports.
SELECT 'train' AS split, * FROM ({rating_train_clean})
UNION ALL
SELECT 'valid' AS split, * FROM ({rating_valid_clean})
