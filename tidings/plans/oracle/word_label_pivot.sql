-- word_label_pivot
SELECT * FROM freq
