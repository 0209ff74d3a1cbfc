"""Estimators: least squares, elastic net, random forest and approximate kernel SVR."""
