"""Offer performance reports: conversion, time to conversion and spending."""
