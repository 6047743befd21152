SELECT id, is_click, encoding_fold, fold AS model_fold FROM folded
