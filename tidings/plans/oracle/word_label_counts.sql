-- word_label_counts
SELECT * FROM wlc
